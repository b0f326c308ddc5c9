"""Column expressions shared by the operators: text decoding, JSON access and ordered scans."""
