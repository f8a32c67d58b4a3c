"""Writers for tables, compacted files, the catalog, databases and run reports."""
