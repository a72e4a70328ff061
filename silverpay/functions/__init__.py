"""Column expressions shared by the jobs. Arguments of type ``str`` are SQL expressions."""
