"""Reading source extracts and publishing warehouse tables and views."""
