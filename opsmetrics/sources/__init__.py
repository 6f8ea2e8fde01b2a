"""Source table readers and warehouse table writers."""
