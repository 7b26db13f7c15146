"""Input tables and the output tables published by jobs."""
