coalesce(array_to_string([t.key || '=' || t.value FOR t IN list_sort(map_entries(tags))], '|'), '')
