"""Learned models over tracking: role prediction and formation clustering."""
