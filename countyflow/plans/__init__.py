"""Jobs composed from the operators: dimensions, panels, projections, indices,
lookups, reports and map layers."""
