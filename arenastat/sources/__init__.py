"""Table readers, declared schemas, the JSON drop folder and landed-file ingest."""
