"""Storage layer: the landing folder, stored tables, archives and scratch space."""
