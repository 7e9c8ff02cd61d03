"""Generic DataFrame building blocks used by the business jobs."""
