"""Jobs that chain sources and operators into the analysis' result tables."""
