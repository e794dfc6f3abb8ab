"""Table loading, delimited text readers and writer, and landing-line parsers."""
