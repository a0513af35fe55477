SELECT * FROM economic_panel
