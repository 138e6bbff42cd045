"""Distributed model training and inference on partitioned window data."""
