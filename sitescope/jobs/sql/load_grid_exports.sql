SELECT * FROM grid
