SELECT * FROM population_history
