"""Reading and writing stored tables, parsing landed feed entries and selecting harvest slices."""
