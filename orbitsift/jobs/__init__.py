"""End-to-end batch jobs that write tables or report evaluation metrics."""
