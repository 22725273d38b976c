"""Composable ``DataFrame -> DataFrame`` operators over readings, stations and station lists."""
