SELECT ord, CASE WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'sin servicio' THEN 'disponibilidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'servicio intermitente' THEN 'disponibilidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'disponibilidad' THEN 'disponibilidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'caída de servicio' THEN 'disponibilidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'lentitud' THEN 'velocidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'velocidad' THEN 'velocidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'velocidad baja' THEN 'velocidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'baja velocidad' THEN 'velocidad' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'falla en red' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'falla cpe' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'falla en red interna' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'falla equipo' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'soporte técnico' THEN 'falla_cpe' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'traslado' THEN 'traslado' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'solicitud de traslado' THEN 'traslado' WHEN lower(regexp_replace(coalesce(CAST(category AS VARCHAR), ''), '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = 'cambio de dirección' THEN 'traslado' ELSE 'disponibilidad' END AS category FROM ticket_exports
