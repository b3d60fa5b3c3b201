"""Reading raw files into bronze and reading and writing warehouse tables."""
