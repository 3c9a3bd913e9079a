"""End-to-end jobs that compose operators and handle file input and output."""
