"""Inputs and outputs: declared schemas, dump ingest, delimited lines, XML records, stores."""
