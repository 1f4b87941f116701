"""DataFrame operators: each takes whole tables and returns a lazy DataFrame."""
