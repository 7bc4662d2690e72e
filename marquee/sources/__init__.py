"""Table schemas, readers, the ``::`` ratings line parser and sinks."""
