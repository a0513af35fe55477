SELECT * FROM projected_indices
