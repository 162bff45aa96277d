SELECT DISTINCT * FROM stage_absences
