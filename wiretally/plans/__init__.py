"""Reports and analyses that transform the input tables into a result DataFrame."""
