"""Table operators over staged report records: selection, resampling, joins, current values."""
