"""Jobs: each takes a session and the folder of the tables (plus optional
parameters) and returns the result as a DataFrame."""
