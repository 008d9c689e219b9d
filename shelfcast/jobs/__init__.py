"""Job entry points for a scheduler, parameterized by input and output paths."""
