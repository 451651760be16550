"""Whole jobs and named queries. Every public function takes (spark, data_dir, ...) and returns
a DataFrame; jobs that write tables write below the session's checkpoint folder unless given an
output path, and return what they wrote as read back."""
