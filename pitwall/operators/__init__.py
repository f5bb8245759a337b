"""Table-level building blocks that know nothing about racing or weather."""
