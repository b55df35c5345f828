"""Reading input tables and publishing versioned outputs."""
