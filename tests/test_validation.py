"""Registration and course rules on accounts and courses built here."""

from __future__ import annotations

import datetime
import os
import tempfile

from pizarra.plans.classes import validate_courses, validate_user_registrations

CREATED = datetime.datetime(2026, 3, 1, 10, 0)


def test_registration_rules(spark):
    folder = tempfile.mkdtemp(prefix="pizarra-users-test-")
    # Made-up accounts; the addresses use reserved example domains.
    rows = [
        (1, "ana", "ana@correo.example", "Ana", "Sol", datetime.date(2000, 1, 1)),
        (2, "ANA ", "otra@correo.example", "Ana", "Luna", datetime.date(2000, 1, 1)),
        (3, "beto", " Ana@Correo.example ", "Beto", "Mar", datetime.date(2018, 3, 2)),
        (4, "  ", "sin-arroba", "Caro", "Rio", None),
        (5, "dani", "dani@correo.ex4mple.c", "Dani", "Paz", datetime.date(2018, 3, 1)),
    ]
    users = spark.createDataFrame(
        [(*r, None, 3, CREATED) for r in rows],
        "user_id long, username string, email string, name string, surname string, birthday date, "
        "cue string, role_id int, created_at timestamp_ntz")
    users.write.parquet(os.path.join(folder, "app_users.parquet"))
    got = {r.user_id: (r.failures, r.is_valid) for r in validate_user_registrations(spark, folder).collect()}
    assert got[1] == ([], True)
    assert got[2] == (["username_taken"], False)
    assert got[3] == (["email_shape", "min_age", "email_taken"], False)
    assert got[4] == (["required", "email_shape"], False)
    assert got[5] == (["email_shape"], False)


def test_course_rules(spark):
    folder = tempfile.mkdtemp(prefix="pizarra-courses-test-")
    rows = [(1, "Lengua", datetime.date(2026, 3, 1), datetime.date(2026, 11, 30), "Primario", "Lengua", "060000002"),
            (2, " ", datetime.date(2026, 3, 1), datetime.date(2026, 2, 1), "Primario", "Lengua", "060000002"),
            (3, "Arte", datetime.date(2026, 3, 1), None, "Primario", None, "060000002")]
    spark.createDataFrame(
        [(*r, 2026, 7) for r in rows],
        "course_id long, name string, start_date date, end_date date, cicle string, curricular_scope string, "
        "cue string, year int, owner_id long").write.parquet(os.path.join(folder, "courses.parquet"))
    got = {r.course_id: (r.failures, r.is_valid) for r in validate_courses(spark, folder).collect()}
    assert got == {1: ([], True), 2: (["required", "end_before_start"], False), 3: (["required"], False)}
