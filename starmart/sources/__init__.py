"""Readers for the raw and staged inputs."""
