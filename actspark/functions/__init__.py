"""Column expressions: keyed random draws, window statistics, spectra and warps."""
