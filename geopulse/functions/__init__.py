"""Column expressions: lenient JSON access, grid cells, UTC days, codecs, regions."""
