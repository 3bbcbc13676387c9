"""I/O for lake tables, source files and the source tables that contain them."""
