"""Business logic transformations shared by jobs, streams and reports."""
