"""End-to-end jobs: property acquisition and cleaning, customer preparation,
exploration reports and segmentation. Each job takes a data folder and returns
a DataFrame; the building blocks live in :mod:`tablelab.operators`."""
