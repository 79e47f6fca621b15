"""Named queries over a folder of landed-extract tables, one function each."""
