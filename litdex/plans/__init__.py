"""End-to-end batch jobs: each reads its inputs, runs operators and publishes to an output location."""
