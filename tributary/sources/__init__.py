"""Reading the feeds (as tables or streams) and writing published results."""
