"""Subscriber behaviour models. Training and scoring are distributed; only model parameters are collected to the driver."""
