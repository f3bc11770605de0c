SELECT nullif(title, '') AS title, season_label, missing FROM {incomplete_report}
