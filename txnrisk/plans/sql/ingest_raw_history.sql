SELECT * FROM canonical
