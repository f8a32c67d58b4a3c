"""Load planning: file selection, chunking and schema selection."""
