"""The index history and the file history: loading them, and the reports that read them."""
