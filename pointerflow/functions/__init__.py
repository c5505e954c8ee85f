"""Column expressions: JSON codec, time conversion, geometry and the DTW kernel."""
