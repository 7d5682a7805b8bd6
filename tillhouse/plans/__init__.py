"""Jobs that move data from one storage layer to the next, and the nightly pipelines."""
