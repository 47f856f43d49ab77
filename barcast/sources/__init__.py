"""Reading and writing the tables barcast works on."""
