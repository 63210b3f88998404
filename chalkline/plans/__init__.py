"""Jobs: each takes a session and the folder holding the stored tables and
returns the DataFrame of one model or report, planned lazily end to end."""
