"""End-to-end jobs. Each job chains operators and writes its results to an output directory."""
