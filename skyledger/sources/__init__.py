"""Table readers, the warehouse layout and fetch transports."""
