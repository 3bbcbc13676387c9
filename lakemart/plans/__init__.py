"""Jobs that build and maintain the lake: bronze files, silver tables and the gold star schema."""
