"""End-to-end jobs. Each takes storage paths and can be rerun from the previous job's output."""
