"""Jobs that bind the operators to a folder of input tables and publish their outputs."""
