"""The vacancy report, its components, and the files published with it."""
