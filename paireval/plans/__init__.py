"""End-to-end jobs that compose operators and write their outputs."""
