"""A six-stage study pipeline in which each stage reads the stored outputs of upstream stages."""
