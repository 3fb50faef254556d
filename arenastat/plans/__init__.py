"""Jobs over a tables folder, stored tables and batch upserts."""
