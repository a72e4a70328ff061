"""Table storage: directories of data files, published through a small manifest."""
