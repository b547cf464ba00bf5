"""Composed jobs: the daily analytics run, its report sections and exports."""
