"""End-to-end batch jobs: each reads its sources, runs operators and writes its outputs under one directory."""
