"""DataFrame -> DataFrame operators of the qualifying analysis."""
