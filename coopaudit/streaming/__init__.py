"""Structured Streaming jobs over arriving movements and loans."""

__all__ = [
    
    
    
    
]
