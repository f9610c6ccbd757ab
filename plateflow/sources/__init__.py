"""I/O for declared tables, versioned warehouse tables and scratch tables."""
